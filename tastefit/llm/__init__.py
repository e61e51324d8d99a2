"""Text corpus preparation for language-model training: filter, deduplicate, tokenize and pack.

Nothing else in the library depends on this subpackage. Per-text operators are column expressions,
so they do not affect ids, duplicate rows or other columns in the caller's DataFrame.
"""

from tastefit.session import register_module_by_value

register_module_by_value(__name__)
