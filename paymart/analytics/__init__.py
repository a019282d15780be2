"""Analytics on the clean rows: profiles, ticket sizes, flows, forecasts and lightweight models."""
