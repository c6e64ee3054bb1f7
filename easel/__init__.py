"""easel: a Spark-native engine for catalogues of nested artwork records.

It loads paged JSON responses into typed tables, enriches artworks with their artists,
answers filtered and paginated reads in bulk, keeps a catalogue current with batch and
streaming upserts, and ranks search hits and similar items, all as DataFrame jobs.
"""

__version__ = "0.1.0"
