"""Writers for report files and the keys they are published under."""

__all__ = [
]
