-- Pre-treatment states with each standard label that the programme gives their concept.
WITH names AS (
    SELECT DISTINCT concept_id, upper(rtrim(unnest(concept_names), ' ')) AS name
    FROM program_workflow_state WHERE program_id = 1
), labels AS (
    SELECT * FROM names
    WHERE name IN ('ACTIVO NO PROGRAMA', 'INICIAR', 'ABANDONO', 'OBITOU', 'TRANSFERIDO PARA', 'TRANSFERIDO DE')
)
SELECT * FROM (${state_history}) LEFT JOIN labels USING (concept_id)
