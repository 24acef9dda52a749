-- uses: panel
SELECT * FROM panel
