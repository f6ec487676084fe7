"""Runnable jobs: each reads the project's tables from a folder, runs the
operators and returns a DataFrame. Jobs that maintain stored tables write
them through a :class:`~velocast.sources.store.TableStore`."""
