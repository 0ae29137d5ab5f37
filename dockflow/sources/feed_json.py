"""Decodes the JSON payloads of crawled pages into regions and their places.

``from_json`` cannot do this losslessly. It accepts trailing text and reformats numbers that it
returns as strings, so the id ``20016100.0`` becomes ``2.00161E7``. Payloads are decoded in Arrow
batches instead, and only the requested regions and fields are sent back to the JVM.
"""

import json
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

_PAGES_PER_STEP = 512


def decode_regions(
    pages: DataFrame, fields: Sequence[str], only_region: str | None = None
) -> DataFrame:
    """Parse the ``payload`` column, replacing it with ``regions`` and ``json_error``.

    ``regions`` is an array of ``(name, places)``. It holds the first region with each name, as long
    as its places are an array of objects. Each place is a struct of ``fields`` as strings, or a map
    of all its keys if ``fields`` is empty. If ``only_region`` is set, other regions are dropped and
    its absence is reported as an error. Both columns are null for a null payload.
    """
    fields = tuple(fields)
    str_type = pa.string()
    place_type = (
        pa.struct(dict.fromkeys(fields, str_type))
        if fields
        else pa.map_(str_type, str_type)
    )
    region_type = pa.struct({"name": str_type, "places": pa.list_(place_type)})
    result_type = pa.struct({"regions": pa.list_(region_type), "json_error": str_type})

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _new_decoder()
        for batch in batches:
            for start in range(0, len(batch), _PAGES_PER_STEP):
                chunk = batch.slice(start, _PAGES_PER_STEP)
                payloads = chunk["payload"].to_pylist()
                results = [
                    _decode_payload(decoder, payload, fields, only_region)
                    for payload in payloads
                ]
                decoded = pa.array(results, result_type)
                passthrough = chunk.drop_columns("payload")
                yield pa.record_batch(
                    passthrough.columns + decoded.flatten(),
                    passthrough.column_names + result_type.names,
                )

    schema = StructType([*pages.drop("payload").schema, *from_arrow_type(result_type)])
    return pages.mapInArrow(decode_batches, schema)


def _new_decoder() -> json.JSONDecoder:
    """Create a decoder that keeps numbers verbatim, as bytes to distinguish them from strings."""
    return json.JSONDecoder(
        parse_int=str.encode,
        parse_float=str.encode,
        parse_constant=_reject_json_constant,
    )


def _decode_payload(
    decoder: json.JSONDecoder,
    payload: str | None,
    fields: tuple[str, ...],
    only_region: str | None,
) -> dict:
    if payload is None:
        return {}
    try:
        # Unlike json.loads, JSONDecoder does not mention a leading BOM in its error message.
        if payload.startswith("\ufeff"):
            raise json.JSONDecodeError(
                "Unexpected UTF-8 BOM (decode using utf-8-sig)", payload, 0
            )
        regions = _places_by_region(decoder.decode(payload), only_region)
        return {
            "regions": [
                (name, [_serialize_place(place, fields) for place in places])
                for name, places in regions.items()
            ]
        }
    except (ValueError, RecursionError) as error:
        return {"json_error": str(error)}


def _places_by_region(
    regions: object, only_region: str | None
) -> dict[str, list[dict]]:
    if not isinstance(regions, list):
        raise ValueError("the payload is not a JSON array")
    places_by_name = {}
    for region in regions:
        match region:
            case {"region_info": {"name": name}} if name is not None:
                places_by_name.setdefault(_as_text(name), region.get("places"))
            case _:
                raise ValueError("a region has no name")
    valid_regions = {
        name: places
        for name, places in places_by_name.items()
        if only_region in (None, name)
        and isinstance(places, list)
        and all(isinstance(place, dict) for place in places)
    }
    if only_region is not None and not valid_regions:
        reason = (
            "has no array of places"
            if only_region in places_by_name
            else "is not listed"
        )
        raise ValueError(f"the region {only_region!r} {reason}")
    return valid_regions


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not valid JSON")


def _serialize_place(place: dict, fields: tuple[str, ...]) -> tuple | list:
    """Convert a place's values to text. Arrow accepts numeric bytes and ASCII strings as is."""
    values = map(place.get, fields) if fields else place.values()
    serialized = [
        (
            value
            if type(value) is bytes or (type(value) is str and value.isascii())
            else _as_text(value)
        )
        for value in values
    ]
    return tuple(serialized) if fields else list(zip(map(_as_text, place), serialized))


def _as_text(value: object) -> str | None:
    """Return strings as is and other values as compact JSON. Unpaired surrogates become ``?``."""
    if value is None:
        return None
    text = value if isinstance(value, str) else _to_json(value)
    return text if text.isascii() else text.encode(errors="replace").decode()


def _to_json(value: object) -> str:
    if isinstance(value, bytes):
        return value.decode()
    if isinstance(value, list):
        return "[" + ",".join(map(_to_json, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{_to_json(k)}:{_to_json(v)}" for k, v in value.items())
            + "}"
        )
    return json.dumps(value, ensure_ascii=False)
