-- uses: silver_customer
WITH people AS (
    SELECT *, string_split(lower(first_name || ' ' || last_name), '') AS letters FROM silver_customer
    WHERE first_name <> '' AND last_name <> '' AND dob_is_valid AND date_of_birth <> DATE '1900-01-01'
),
pairs AS (
    SELECT a.row_id AS row_id_a, b.row_id AS row_id_b, _silver_entity AS source_entity, date_of_birth,
        a.letters AS these, b.letters AS those, list_distinct(a.letters || b.letters) AS alphabet
    FROM people a JOIN people b USING (_silver_entity, date_of_birth)
    WHERE a.row_id < b.row_id AND (a.first_name <> b.first_name OR a.last_name <> b.last_name)
)
-- levenshtein counts bytes, so each pair is first spelt in an alphabet of single bytes.
SELECT row_id_a, row_id_b, source_entity, date_of_birth,
    levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN these], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN those], ''))::INT AS distance
FROM pairs WHERE distance <= 2
