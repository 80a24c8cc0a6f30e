"""Plain stand-ins for the keyed state of a stateful processor."""

from __future__ import annotations

from typing import Any


class Value:
    def __init__(self, *_: Any) -> None:
        self.value: Any = None

    def exists(self) -> bool:
        return bool(self.value)

    def get(self) -> Any:
        return self.value

    def update(self, value: Any) -> None:
        self.value = value

    put = update

    def appendList(self, values: list) -> None:
        self.value = [*(self.value or []), *values]

    def clear(self) -> None:
        self.value = None


class Map:
    """Counts its writes."""

    def __init__(self, *_: Any) -> None:
        self.items: dict = {}
        self.writes = 0

    def keys(self):
        return iter(list(self.items))

    def iterator(self):
        return iter(list(self.items.items()))

    def getValue(self, key: tuple) -> tuple:
        return self.items[key]

    def updateValue(self, key: tuple, value: tuple) -> None:
        self.items[key] = value
        self.writes += 1

    def removeKey(self, key: tuple) -> None:
        del self.items[key]
        self.writes += 1


class Handle:
    getValueState, getListState, getMapState = Value, Value, Map

    def __init__(self) -> None:
        self.timers: list[int] = []

    def registerTimer(self, at: int) -> None:
        self.timers.append(at)


class Watermark:
    def __init__(self, millis: int) -> None:
        self.millis = millis

    def getCurrentWatermarkInMs(self) -> int:
        return self.millis
