"""sparklex: build an enriched Malay lexicon from crawled news with Spark.

The package turns landed news articles and crawl snapshots (news site pages,
dictionary pages, encyclopedia API responses) into a lexicon: every word with
its definition, parts of speech, root, derived forms, length band, sentiment
and linked named entities. It also publishes the lexicon as key-value records
and as a property graph, in batch or with Structured Streaming.

Layout:

* ``sources``   - table readers with explicit schemas, CSV/TSV sinks, the
  shared workspace where stages hand tables to each other, page fetching.
* ``functions`` - ``Column -> Column`` helpers (text cleaning, key stems) and
  the small per-page HTML helpers used inside Arrow UDFs.
* ``operators`` - ``DataFrame -> DataFrame`` steps (tokenize, parse pages,
  enrich, link entities, keys, graph, reports, sketches).
* ``plans``     - jobs that read the raw tables from a folder and compose the
  operators end to end; each takes ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming jobs (message topic, graph upserts,
  key-value upserts).
"""

__version__ = "0.1.0"
