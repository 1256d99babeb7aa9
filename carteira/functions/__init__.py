"""Column expressions built only from Spark's built-in functions.

They stay inside whole-stage code generation: no Python UDFs.
"""
from carteira.functions.paths import (
    percent_decode,
    day_text_in_path,
    day_in_path,
    day_error,
    folder_of,
    last_folder_name,
    replace_first,
)
from carteira.functions.tiers import weight_tier, TIER_BOUNDS, TIER_LABELS

__all__ = [
    
     "percent_decode", "day_text_in_path",
    "day_in_path", "day_error", "folder_of", "last_folder_name", "replace_first",
    "weight_tier", "TIER_BOUNDS", "TIER_LABELS",
    
]
