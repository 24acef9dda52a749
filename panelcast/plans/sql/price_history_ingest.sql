-- uses: curated_prices
SELECT * FROM curated_prices
