"""Business reports built on the star schema.

Each report joins only the dimensions it needs and uses labels as stored; see `Star.totals` for how invalid keys
affect the results. Sums are exact, ignore nulls, and return null when there are no non-null values.
"""
