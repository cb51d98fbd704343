-- The number and mean of the known ages per name, from all pairs at once.
SELECT name, count(age) AS n, avg(age) AS avg_age FROM person_ages GROUP BY name
