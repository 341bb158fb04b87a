"""Incremental loads that process each new file exactly once, even across restarts.

Events can arrive weeks late and none may be dropped, so these streams do not use watermarks.
"""
