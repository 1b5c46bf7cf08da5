"""friendwalk: breadth-first discovery of a friend graph on Spark.

A crawl reads user ids from a topic, looks up each id's friend list (a JSON
document returned by a friend-list service), keeps the accepted answers,
extracts the listed ids and feeds every id not yet visited back as input.
This package expresses each of those steps as a DataFrame function, plus the
batch and streaming jobs that chain them, and the reports a crawl team runs
over the captured topic, the captured answers and the saved visited set.

Subpackages:

* ``sources``    -- table schemas, table and stream readers, keyless-record
                    writers and snapshot tables.
* ``functions``  -- column expressions: id validity, URL encoding, strict JSON
                    parsing of friend-list bodies, fetch outcomes.
* ``operators``  -- DataFrame operators: response filters, list extraction,
                    edges, set operations, visited-set maintenance, history,
                    topic checks, approximate reports, the fetcher.
* ``plans``      -- multi-step plans: breadth-first search and its variants,
                    connected components, per-seed reach, and the table jobs.
* ``streaming``  -- Structured Streaming jobs, including the continuous crawl
                    that feeds discovered ids back to its own input.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
