"""Text preprocessing for language-model training: filtering, extraction, deduplication, decontamination and packing.

Nothing else in the library depends on this subpackage. Its README describes the operators and their conventions.
"""

from areascore.distributed.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
