"""Intermediate steps of the reports and deployments, each exposed as its own table.

Use these to debug a report row or a deployment by inspecting one step's output for every input row.
They call the same code as the full jobs.
"""
