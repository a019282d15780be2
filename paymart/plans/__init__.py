"""Batch jobs that load and maintain the raw (bronze), clean (silver) and star schema (gold) layers."""
