"""Turn a table of documents into training data for a language model.

Every operator takes a DataFrame with an integer `doc_id` and a string `text`.

* Classification and filtering: `quality_classifier`, `host_rules`, `language_id`, `toxicity`
* Deduplication and decontamination: `line_dedup`, `jaccard_join`, `decontamination`
* Training data layout: `sharding`, `packing`, `token_store`

`queries` runs each operator on the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
