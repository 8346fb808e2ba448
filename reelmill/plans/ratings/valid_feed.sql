-- uses: counted_votes
SELECT * FROM counted_votes WHERE in_feed AND rated_at IS NOT NULL
