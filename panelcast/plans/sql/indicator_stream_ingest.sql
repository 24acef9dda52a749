-- uses: curated_indicators
SELECT * FROM curated_indicators
