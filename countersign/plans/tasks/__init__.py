"""Jobs for workflow task assignment and progress."""
