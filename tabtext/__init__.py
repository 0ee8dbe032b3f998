"""tabtext: take messy tables of text, categories and numbers to an evaluated classifier.

Sub-packages:

- ``functions``  column expressions (parsing, repairs, durations, text)
- ``sources``    table, CSV-line and model readers and writers
- ``operators``  DataFrame -> DataFrame steps (cleaning, profiling, sampling,
                 features, modelling, metrics, merging)
- ``plans``      the jobs that compose them, one function per query
- ``streaming``  the same jobs as Structured Streaming queries
"""

__version__ = "0.1.0"
