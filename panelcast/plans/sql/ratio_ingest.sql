-- uses: curated_ratios
SELECT * FROM curated_ratios
