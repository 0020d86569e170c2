"""Discover queries and commands by introspection, avoiding a registry that could go stale."""

import inspect
from collections.abc import Callable
from types import ModuleType


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the modules' public functions by name, in definition order, excluding imports."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
