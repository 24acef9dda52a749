-- uses: validated_requests
SELECT * FROM validated_requests
