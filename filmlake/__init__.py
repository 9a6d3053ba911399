"""filmlake: a Spark library that loads, checks and reports on a film and television catalogue.

The library reads raw dumps of titles, people, credits and crawled side files, types and cleans
them into ten catalogue tables, checks their keys and references, and answers analytical reports
over them. All work is expressed with DataFrame operations so that Spark can plan, partition and
scale it.
"""

from filmlake.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
