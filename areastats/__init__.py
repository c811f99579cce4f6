"""areastats: facilities-versus-population analytics on Spark.

The package turns a school registry, a community-library registry and a census
printed as a sectioned report into a small conformed model (provinces,
departments, libraries, schools, levels, school levels), audits the registries,
and answers coverage reports over that model.  Everything is expressed as
DataFrame operators so that Catalyst plans the work and executors run it.

Layout:

- ``sources``   reading the landed files and registry tables
- ``functions`` column expressions (e-mail provider, founding year, folding ...)
- ``operators`` table operators (dense ids, sections, box statistics, audits ...)
- ``plans``     the cleaning pipeline, reports and whole jobs
- ``streaming`` incremental ingestion of newly landed files
"""

__version__ = "0.1.0"
