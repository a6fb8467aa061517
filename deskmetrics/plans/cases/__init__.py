"""Jobs for tickets that are linked as duplicates or follow-ups of each other."""
