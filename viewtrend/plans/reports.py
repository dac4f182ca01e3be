"""Every report by name, for the command line."""

from viewtrend.plans import discovery, exports, graph, history, labelling, logs, search, viewing

REPORTS = {
    name: getattr(module, name)
    for module in (viewing, search, logs, exports, graph, discovery, history, labelling)
    for name in dir(module)
    if not name.startswith("_")
    and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and getattr(module, name).__code__.co_varnames[:2] == ("spark", "tables_dir")
}
