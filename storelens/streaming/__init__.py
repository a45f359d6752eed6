"""Tables updated incrementally from streams or batch loads.

Sales can be reported years late, so no watermarks are used and late rows are never dropped. Results are
independent of batch boundaries, and restarts neither lose nor double-count rows.
"""
