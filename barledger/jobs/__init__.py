"""Batch jobs that apply the plans to a landing zone and write the results to a store."""
