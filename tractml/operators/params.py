"""Shared ML Param declarations for the library's pipeline stages."""

from __future__ import annotations

from pyspark.ml.param import Param, Params, TypeConverters


def list_param(name: str, doc: str) -> Param:
    """A JSON-serializable list Param whose items may be null (unfitted features)."""
    return Param(Params._dummy(), name, doc, typeConverter=TypeConverters.identity)


def float_param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc, typeConverter=TypeConverters.toFloat)


def bool_param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc, typeConverter=TypeConverters.toBoolean)


def as_float_list(values) -> list:
    """Floats for JSON: None stays None (a feature without fitted values)."""
    return [None if v is None else float(v) for v in values]
