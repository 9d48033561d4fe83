"""Raw sources: log lines, catalogue files, field maps and the staging loaders."""
