-- uses: quality_policies
SELECT * FROM quality_policies
