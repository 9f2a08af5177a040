"""Restartable batch jobs that update stored tables at each stage of the planning cycle."""
