-- The raw postings that are not too old.
SELECT raw_postings.* FROM raw_postings JOIN {{post_age_days}} USING (posting_id) WHERE is_kept
