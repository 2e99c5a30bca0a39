"""Directory swaps with crash recovery. A swap takes two renames, so it is not atomic."""

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from postsieve.sources.files import Location

SUPERSEDED = "_superseded"
_PENDING_ARCHIVE = "_leaving"
# A more recent swap may still be running and need its backup to roll back.
_ABANDONED_AFTER_NANOSECONDS = 24 * 3_600 * 10**9


@dataclass(frozen=True)
class FolderSwapper:
    """Replaces subdirectories of ``live``, archiving the old ones in hidden paths in ``history``.

    Nothing is deleted: replaced data stays in ``_superseded`` until a retention job removes it.
    """

    live: Location
    history: Location

    def put(self, staging_dir: Location, names: Sequence[str]) -> None:
        """Swap in the named subdirectories of ``staging_dir``, rolling all back on failure."""
        swap_id = _make_timestamped_name()
        swapped_names = []
        backup_dir = self.history / _PENDING_ARCHIVE / swap_id
        try:
            for name in names:
                while not (staging_dir / name).move_to(self.live / name):
                    (self.live / name).move_to(
                        backup_dir / _make_timestamped_name() / name
                    )
                swapped_names.append(name)
            if backup_dir.exists():
                backup_dir.move_to(self.history / SUPERSEDED / swap_id)
        except BaseException:
            for name in swapped_names:
                (self.live / name).move_to(staging_dir / name)
            self._bring_back(backup_dir)
            raise

    def repair(self) -> None:
        """Restore the latest backup of each directory left missing by an interrupted swap."""
        for swap_id in reversed((self.history / _PENDING_ARCHIVE).children()):
            self._bring_back(backup_dir := self.history / _PENDING_ARCHIVE / swap_id)
            if (
                time.time_ns() - int(swap_id.partition("-")[0])
                > _ABANDONED_AFTER_NANOSECONDS
            ):
                backup_dir.move_to(self.history / SUPERSEDED / swap_id)

    def _bring_back(self, backup_dir: Location) -> None:
        for move_id in reversed(backup_dir.children()):
            for name in (backup_dir / move_id).children(hidden=True):
                if not (self.live / name).exists():
                    (backup_dir / move_id / name).move_to(self.live / name)


def _make_timestamped_name() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
