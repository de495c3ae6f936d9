-- uses: rule_messages
SELECT * EXCLUDE (message) FROM rule_messages
