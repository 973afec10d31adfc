"""DataFrame transformations used to build jobs and queries.

Many scan their input more than once. Pass them a table or a cheap view of one, and materialize
expensive inputs with ``cotravel.scratch.materialize`` first.
"""
