-- The distinct entries of the lookup that is kept as a property.
WITH lines AS (
    SELECT unnest(regexp_split_to_array(property_value, '\r?\n')) AS line
    FROM global_property
    WHERE property = 'visits.mapping'
), entries AS (
    SELECT trim(split_part(line, ':', 1)) AS encounter_type,
           trim(split_part(split_part(line, ',', 1), ':', 2)) AS visit_type,
           string_split(line[strpos(line, ',') + 1:], ':') AS parts
    FROM lines
    WHERE regexp_matches(line, '^ *[0-9]{1,9} *: *[0-9]{1,9} *,')
)
SELECT DISTINCT encounter_type::INT AS encounter_type, visit_type::INT AS visit_type,
       rtrim(ltrim(if(len(parts) = 1, parts[1], array_to_string(parts[:-2], ':')), ' '), ' -') AS encounter_label,
       rtrim(ltrim(if(len(parts) = 1, NULL, parts[-1]), ' '), ' -') AS visit_label
FROM entries
