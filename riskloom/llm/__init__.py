"""Training-data operators: token files, tokenising, de-duplication, mixing and filters.

Nothing else in the library imports this subpackage. Its functions are sent to
Python workers by value, so executors need no copy of the package.
"""

from riskloom.session import ship_by_value

ship_by_value(__name__)
