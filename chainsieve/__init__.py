"""chainsieve: narrow deployed smart contracts to a short review queue with Spark.

The library is a set of functions from DataFrames to DataFrames, grouped as

* ``sources``    – declared schemas, table readers and writers;
* ``functions``  – reusable Column expressions (address and chain hygiene,
                   byte diversity, raw-amount arithmetic, scores);
* ``operators``  – the relational building blocks: universe filters,
                   features, labels, liquidity, models and evaluation;
* ``plans``      – whole jobs that read a folder of tables and return or
                   write results;
* ``streaming``  – incremental and streaming maintenance of the same results.
"""

__version__ = "0.1.0"
