-- The stored fact rows of 2023 and 2024 with their time attributes.
SELECT * FROM mart_fact JOIN mart_time USING (id_tempo) WHERE anomes BETWEEN '202301' AND '202412'
