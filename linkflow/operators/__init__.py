"""DataFrame -> DataFrame transforms, grouped by subject.

``positions``     filters, snapshots and timestep counts over trajectories
``stats``         speed statistics per timestep, window and link
``changelog``     current views, history and checks of stored changelogs
``raw``           maintenance of the stored raw table
``reads``         bounded pages and lookups served from stored tables
``topic_checks``  health and quality reports over the topic log
``trips``         per-vehicle sequences: visits, routes, trips, stops
``traffic``       per-link traffic measures, rankings and distributions
``routing``       least travel times over the road network
``forecast``      next-window speed forecasting
"""
