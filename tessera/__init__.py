"""tessera: Spark DataFrame operators for language-model data work.

Training-text preparation, chat structures, tokens and n-gram tables, retrieval,
evaluation statistics over logged logits, candidate filters, importance and
quantisation audits, benchmark analytics and service metrics, all expressed as
lazy DataFrame transformations.
"""

__version__ = "0.1.0"
