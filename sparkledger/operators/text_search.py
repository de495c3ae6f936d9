"""Bulk search of a text column for a table of terms, without a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.functions.text import text_matches
from sparkledger.operators.bloom import bloom_filter_by_keys
from sparkledger.operators.lookups import lookup
from sparkledger.operators.pairing import join_group_members, salt_members
from sparkledger.operators.timeline import Timeline, total
from sparkledger.session import fixed_partitions
from sparkledger.storage.scratch import Scratch

# Terms up to this length are matched directly. Longer ones are found by an n-gram of this length.
MAX_NGRAM_LENGTH = 24


def find_terms(
    searches: DataFrame,
    df: DataFrame,
    key_col: str,
    text_col: str,
    modes: Sequence[str],
    scratch: Scratch,
) -> DataFrame:
    """Return `needle` and the row key for each text that contains a search term.

    `searches` holds distinct `term` and `ignore_case` pairs. `needle` is a normalized search key
    shared by equivalent searches, such as case variants of a case-insensitive term. A boolean
    column for each of the `modes` indicates whether the text matches in that mode.

    Short terms are joined to the texts' substrings. A name has over a hundred substrings and few
    match a term, so a Bloom filter drops nearly all the others in the task that generates them.
    """
    term = F.col("term")
    search_key = _search_key(F.col("term"))
    terms = searches.select(_fold_case(term).alias("term"), "ignore_case").distinct()
    is_short = _is_single_ngram(term)
    lengths = F.collect_set(F.when(is_short, F.length(term)))
    stats = F.struct(
        F.collect_set("ignore_case"),
        lengths,
        F.count_if(is_short),
        F.count_if(~is_short),
    )
    terms, (case_flags, lengths, n_short, n_long) = scratch.keep_measured(terms, stats)

    texts = df.filter(F.col(text_col).isNotNull()).select(
        key_col, F.col(text_col).alias("text")
    )
    repartitioned = texts.repartition(fixed_partitions(df.sparkSession), key_col)
    candidates = bloom_filter_by_keys(
        _explode_substrings(repartitioned, case_flags, lengths),
        terms.filter(is_short),
        n_short,
    )
    candidates = candidates.select(search_key, key_col, *map(_matches_mode, modes))
    matches = lookup(
        candidates, terms.filter(is_short).select(search_key), "needle", how="left_semi"
    )
    if n_long:
        matches = matches.unionByName(
            _find_by_ngram(terms.filter(~is_short), texts, key_col, modes, scratch)
        )
    return matches


def find_candidate_pairs(
    searches: DataFrame, texts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Pair each search with the `text_key` of every text that contains its term's rarest n-gram.

    Texts are split into n-grams of the required lengths, and an equi-join keeps those found in a
    term. A short term is a single n-gram, so all its candidates are matches. A long term uses its
    n-gram with the lowest document frequency, so common substrings don't inflate the candidate set.
    """
    term = _fold_case(F.col("term"))
    length = F.least(F.length(term), F.lit(MAX_NGRAM_LENGTH))
    numbered = searches.withColumn("number", F.monotonically_increasing_id())
    stats = F.struct(F.collect_set("ignore_case"), F.collect_set(length))
    numbered, (case_flags, lengths) = scratch.keep_measured(numbered, stats)

    ngrams = numbered.select(
        "number", "ignore_case", length.alias("width"), _explode_ngrams(term)
    )
    term_ngrams = ngrams.filter(F.length("window") == F.col("width"))
    term_ngrams = term_ngrams.select(
        "number", F.xxhash64("ignore_case", "window").alias("key")
    )
    text_ngrams = (
        texts.withColumn(
            "ignore_case", F.explode(F.lit(case_flags).cast("array<boolean>"))
        )
        .select(
            F.col("key").alias("text_key"),
            "ignore_case",
            _explode_ngrams(_fold_case(F.col("text"))),
        )
        .select(
            "text_key", F.explode(_prefix_hashes(F.col("window"), lengths)).alias("key")
        )
        .dropna(subset="key")
    )
    hits = lookup(
        text_ngrams,
        scratch.keep(term_ngrams.select("key").distinct()),
        "key",
        how="left_semi",
    )
    hits = scratch.keep(hits.distinct())

    frequencies = lookup(term_ngrams, hits.groupBy("key").count(), "key").fillna(
        {"count": 0}
    )
    rarest = frequencies.groupBy("number").agg(
        F.min_by("key", F.struct("count", "key")).alias("key")
    )
    search = F.struct("term", "ignore_case").alias("search")
    keyed_searches = scratch.keep(numbered.join(rarest, "number").select(search, "key"))

    group_sizes = keyed_searches.groupBy("key").agg(F.count("*").alias("size"))
    candidates = lookup(hits, group_sizes, "key", how="inner")
    candidates = candidates.select("text_key", F.struct("key", "size").alias("probe"))
    pairs = join_group_members(
        candidates,
        F.col("probe"),
        salt_members(lookup(keyed_searches, group_sizes, "key"), "search"),
    )
    return pairs.select("search.*", "text_key")


def paginate_matches(
    searches: DataFrame,
    matches: DataFrame,
    key_col: str,
    modes: Sequence[str],
    page_size: int,
    output_col: str,
) -> DataFrame:
    """Split keys from `find_terms` into ascending pages of `page_size` per search and `match_mode`.

    Each page has its `page_no` and the totals. A search with no matches gets a single empty page.
    Matches are numbered in slices, so even a search that matches a third of the table does not
    overload one task. All modes and searches with the same `needle` share rows until after the
    last shuffle.
    """
    offsets = {
        f"place_{mode}": total(F.col(mode).cast("int"), before=True) for mode in modes
    }
    numbered = Timeline(matches, ["needle"], [key_col]).running(matches, **offsets)
    page_numbers = [
        F.when(F.col(m), _div(F.col(f"place_{m}"), page_size)).alias(m) for m in modes
    ]
    paged = numbered.select("needle", key_col, *page_numbers)
    paged = paged.withColumn("page_no", F.explode(F.array_distinct(F.array(*modes))))
    page_no = F.col("page_no")
    total_rows = F.col("total_rows")
    key_lists = [
        F.collect_list(F.when(F.col(mode) == page_no, F.col(key_col))) for mode in modes
    ]
    sorted_lists = [
        F.sort_array(keys).alias(mode) for keys, mode in zip(key_lists, modes)
    ]
    pages = (
        paged.filter(page_no.isNotNull()).groupBy("needle", page_no).agg(*sorted_lists)
    )

    counts = matches.groupBy("needle").agg(
        F.array(*map(F.count_if, modes)).alias("totals")
    )
    terms = searches.select("term", "ignore_case")
    search_key = _search_key(_fold_case(F.col("term")))
    term_counts = lookup(terms, counts, "needle", search_key)
    matched = lookup(
        pages, term_counts.select("*", search_key), "needle", how="inner"
    ).drop("needle")
    empty_page = {"page_no": F.lit(0), "totals": F.lit([0] * len(modes))}
    unmatched = term_counts.filter(F.col("totals").isNull())
    all_pages = matched.unionByName(
        unmatched.withColumns(empty_page | dict.fromkeys(modes, F.array()))
    )

    by_mode = [
        F.struct(
            F.lit(mode).alias("match_mode"),
            F.col(mode).alias(output_col),
            F.col("totals")[index].alias("total_rows"),
        )
        for index, mode in enumerate(modes)
    ]
    mode_pages = all_pages.select(
        "term", "ignore_case", page_no, F.inline(F.array(*by_mode))
    )
    total_pages = _div(total_rows + page_size - 1, page_size).alias("total_pages")
    return mode_pages.filter((page_no == 0) | (F.size(output_col) > 0)).select(
        "term",
        "match_mode",
        "ignore_case",
        page_no,
        output_col,
        total_rows,
        total_pages,
    )


def _explode_substrings(
    df: DataFrame, case_flags: Sequence[bool], lengths: Sequence[int]
) -> DataFrame:
    """Explode each row's `folded` text into its distinct substrings (`term`) of the given lengths.

    Sorting makes n-grams with a common prefix adjacent. A substring is therefore new exactly if the
    previous n-gram does not start with it, which allows deduplication without a shuffle.
    """
    with_flags = df.withColumn(
        "ignore_case", F.explode(F.lit(case_flags).cast("array<boolean>"))
    )
    folded = with_flags.withColumn("folded", _fold_case(F.col("text")))
    with_ngrams = folded.withColumn(
        "windows", F.sort_array(_ngram_array(F.col("folded")))
    )
    adjacent_pairs = F.arrays_zip("windows", F.concat(F.lit([""]), "windows"))
    ngrams = with_ngrams.select("*", F.inline(adjacent_pairs).alias("window", "before"))
    with_max_length = ngrams.withColumn("room", F.length("window"))
    with_lengths = with_max_length.withColumn(
        "width", F.explode(F.sequence(F.lit(1), "room"))
    )
    substrings = with_lengths.filter(F.col("width").isin(list(lengths)))
    # Wrap the substring in an explode so it is evaluated once rather than at every reference.
    substrings = substrings.withColumn(
        "term", F.explode(F.array(F.left("window", "width")))
    )
    deduplicated = substrings.filter(~F.startswith("before", "term"))
    return deduplicated.select(*df.columns, "ignore_case", "folded", "term")


def _find_by_ngram(
    searches: DataFrame,
    df: DataFrame,
    key_col: str,
    modes: Sequence[str],
    scratch: Scratch,
) -> DataFrame:
    """Find matches for case-folded terms that are not a single n-gram.

    Single-n-gram texts cannot contain such a term and are skipped. Each distinct text is searched
    once, and only the pairs from `find_candidate_pairs` are verified.
    """
    text = F.col("text")
    df = df.filter(~(_is_single_ngram(text) & _is_single_ngram(F.lower(text))))
    texts = df.groupBy(text).agg(F.count("*").alias("size"))
    texts = texts.repartition(fixed_partitions(df.sparkSession), text)
    texts = scratch.keep(texts.withColumn("key", F.monotonically_increasing_id()))

    pairs = lookup(
        find_candidate_pairs(searches, texts, scratch), texts, "key", "text_key"
    )
    group = F.struct(F.col("text_key").alias("key"), "size").alias("rows")
    confirmed = pairs.withColumn("folded", _fold_case(text)).filter(
        F.contains("folded", "term")
    )
    matches = confirmed.select(
        _search_key(F.col("term")), *map(_matches_mode, modes), group
    )
    return join_group_members(
        matches, F.col("rows"), salt_members(lookup(df, texts, "text"), key_col)
    ).drop("rows")


def _is_single_ngram(text: Column) -> Column:
    """Check whether one n-gram uniquely represents the text. Invalid UTF-8 reads as U+FFFD."""
    has_replacement_char = F.make_valid_utf8(text).contains("\ufffd")
    return (F.length(text) <= MAX_NGRAM_LENGTH) & ~has_replacement_char


def _matches_mode(mode: str) -> Column:
    """Check whether a `folded` text already known to contain `term` matches it in this mode."""
    matches = text_matches(F.col("folded"), F.col("term"), mode)
    return (F.lit(True) if mode == "contains" else matches).alias(mode)


def _search_key(folded_term: Column) -> Column:
    return F.concat(
        F.when(F.col("ignore_case"), "~").otherwise("="), folded_term
    ).alias("needle")


def _div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _fold_case(text: Column) -> Column:
    return F.when(F.col("ignore_case"), F.lower(text)).otherwise(text)


def _ngram_array(text: Column) -> Column:
    """Extract the n-gram starting at each position in a single pass, using a regex lookahead."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{1,{MAX_NGRAM_LENGTH}}}))."))


def _explode_ngrams(text: Column) -> Column:
    return F.explode(F.array_distinct(_ngram_array(text))).alias("window")


def _prefix_hashes(ngram: Column, lengths: Sequence[int]) -> Column:
    """Hash the n-gram's prefix of each length, or return null where the n-gram is too short."""
    hashes = [
        F.when(
            F.length(ngram) >= length,
            F.xxhash64("ignore_case", F.left(ngram, F.lit(length))),
        )
        for length in sorted(lengths)
    ]
    return F.array(*hashes).cast("array<bigint>")
