"""Text corpus preparation for language model training.

- ``warc``: parallel reading and writing of WARC archives.
- ``language_id``, ``quality_classifier``, ``quality_rules``, ``secret_scan``: text classification.
- ``substring_dedup``, ``line_dedup``, ``jaccard_join``: deduplication.
- ``decontamination``: benchmark contamination detection.
- ``mixing``: sampling a training mix with target weights.
- ``models``, ``commands``: model persistence and a CLI command for each job.

Documents are rows with an integer ``doc_id`` and a ``text``. ``queries`` applies each operator to
the tables in a data directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
