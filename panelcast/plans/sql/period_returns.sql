-- uses: returns
SELECT * FROM returns
