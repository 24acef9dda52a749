-- uses: frame
SELECT * FROM frame WHERE gdp IS NOT NULL AND durables IS NOT NULL
