-- The clean rows, with the extract that each comes from.
WITH raw AS (${raw_rows})
${cleaned}
