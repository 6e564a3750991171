"""lensfold: image featurization and dimensionality reduction as Spark jobs.

The package turns folders and ZIP uploads of class-labelled photos into
compact feature tables: it scans files, labels them from their folders,
decodes and resizes pixels, embeds them with a supplied network by
distributed batch inference, reduces the embeddings with principal
component analysis and stores the results.  Every step is a DataFrame
transformation that Spark plans, partitions and shuffles.

Layout:

* ``lensfold.sources``   file listings, archives, Parquet and CSV storage
* ``lensfold.functions`` column functions: paths, vectors, pixels
* ``lensfold.operators`` table operators: features, PCA, inference, neighbours
* ``lensfold.plans``     end-to-end jobs (featurize, reduce, export)
* ``lensfold.streaming`` incremental versions of the jobs
* ``lensfold.jobs``      ready-made jobs over a folder of the input tables
"""

__version__ = "0.1.0"
