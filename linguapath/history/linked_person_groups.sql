WITH RECURSIVE seen AS (
    SELECT DISTINCT person_id, pathway_id FROM referral WHERE is_latest AND person_id IS NOT NULL
),
link AS (
    SELECT DISTINCT one.person_id, other.person_id AS neighbour FROM seen one JOIN seen other USING (pathway_id)
),
reachable (origin, person_id) AS (
    SELECT person_id, person_id
    FROM seen
    WHERE person_id NOT IN (SELECT person_id FROM link WHERE neighbour < person_id)
    UNION
    SELECT origin, neighbour FROM reachable JOIN link USING (person_id) WHERE neighbour > origin
),
members AS (
    SELECT person_id, min(origin) AS group_id FROM reachable GROUP BY person_id
),
sizes AS (
    SELECT group_id, count(DISTINCT person_id) AS group_size, count(DISTINCT pathway_id) AS group_pathways
    FROM members
    JOIN seen USING (person_id)
    GROUP BY group_id
)
SELECT person_id, group_id, group_size, group_pathways FROM members JOIN sizes USING (group_id)
