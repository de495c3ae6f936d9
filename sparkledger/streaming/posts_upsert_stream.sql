-- uses: posts_ingest_job
SELECT post_id, title, body, file_id, count(*) OVER (PARTITION BY post_id) AS n_seen
FROM posts_ingest_job JOIN landed_files USING (file_id)
WHERE post_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY landed_at DESC, file_id DESC, pos DESC) = 1
