-- The mean age of each name.
SELECT name, avg(age) AS avg_age FROM person_ages GROUP BY name
