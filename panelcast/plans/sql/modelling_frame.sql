-- uses: frame
SELECT * FROM frame
