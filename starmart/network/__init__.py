"""Graph analysis of the city, with zones as nodes connected by trips.

Trips are aggregated to one edge per route before iterating. Each iteration is checkpointed to the
shared directory, which truncates the lineage and gives the planner the true size of the next input.
"""
