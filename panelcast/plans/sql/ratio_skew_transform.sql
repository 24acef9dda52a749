-- uses: ratio_transform
SELECT * FROM ratio_transform
