"""Compositions of the operators into whole planning jobs."""
