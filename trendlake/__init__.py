"""trendlake: a Spark-native lake for regional trending-video statistics.

Daily trending statistics arrive as CSV files per region, category lookups as
nested JSON documents and object-arrival notifications as JSON messages.  The
package lands them (raw layer), cleanses and types them into partitioned
Parquet (cleansed layer), joins statistics to categories (analytics layer) and
answers reporting questions over all three, in batch or as files arrive.

Layout:

* ``functions``  column expressions (date parsing, tags, object keys, text)
* ``sources``    readers of landed tables, CSV files, JSON documents and events
* ``sinks``      partitioned writers, write modes, compaction, manifests
* ``operators``  DataFrame transforms: cleansing, joins, reports, sketches
* ``plans``      complete jobs and reports taking a SparkSession and a folder
* ``streaming``  incremental and event-driven versions of the jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
