"""regatlas: Spark jobs for a registry of pharmaceutical product registrations.

``sources`` reads the registry export and state tables and writes versioned
tables; ``functions`` holds column expressions; ``operators`` holds the
DataFrame operations (marts, address dimension, geocoding, map data, reports);
``plans`` chains them into jobs; ``streaming`` runs the incremental jobs on
arriving export files.
"""
