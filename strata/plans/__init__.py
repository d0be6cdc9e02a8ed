"""Dataflows: the raw, entity and publishing layers, whole loads, reports and jobs."""
