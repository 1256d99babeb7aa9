"""Writers: the raw store, the refined catalog table, JSON exports."""

__all__ = [
           ]
