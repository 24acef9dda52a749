-- uses: quarterly_means
SELECT * FROM quarterly_means
