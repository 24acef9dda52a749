-- uses: ratio_frame
SELECT * FROM ratio_frame
