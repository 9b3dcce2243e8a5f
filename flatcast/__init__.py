"""flatcast: resale-transaction analytics and price forecasting on Spark.

The package cleans raw sale batches, derives pricing features, builds a
town-by-month panel, trains and evaluates gradient-boosted price models,
forecasts town prices recursively, generates what-if scenarios and scores a
message stream.  Everything runs as Spark DataFrame, MLlib and Structured
Streaming plans; nothing is pulled through the driver.

Layout:

* ``functions``  - ``Column -> Column`` building blocks (parsing, features,
  seeded draws, message codecs).
* ``operators``  - ``DataFrame -> DataFrame`` operators (cleaning, panel,
  profiles, draws, models, forecast).
* ``sources``    - readers and writers (CSV/Parquet batches, topic).
* ``streaming``  - Structured Streaming validation and scoring.
* ``plans``      - named analyses over a data folder, one function per query.
* ``jobs``       - end-to-end entry points with input and output locations.
"""

__version__ = "0.1.0"
