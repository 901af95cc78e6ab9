"""Folder layout of the tables and checkpoints kept by the streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class StreamStore:
    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    def tier(self, name: str) -> str:
        return self.raw if name == "currently" else f"{self.root}/tiers/{name}"

    def changes(self, name: str) -> str:
        return f"{self.root}/changes/{name}"

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/checkpoints/{query}"

    @property
    def sketches(self) -> str:
        return f"{self.root}/sketches"

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def replay_log(self) -> str:
        return f"{self.root}/replay/log"

    @property
    def replay_rejects(self) -> str:
        return f"{self.root}/replay/rejects"

    @property
    def timetable(self) -> str:
        return f"{self.root}/timetable"

    @property
    def digests(self) -> str:
        return f"{self.root}/digests"

    @property
    def journal(self) -> str:
        return f"{self.root}/journal"

    @property
    def snapshot(self) -> str:
        return f"{self.root}/trending"

    @property
    def history(self) -> str:
        return f"{self.root}/history"

    @property
    def ranking(self) -> str:
        return f"{self.root}/ranking"

    @property
    def kpis(self) -> str:
        return f"{self.root}/kpis"
