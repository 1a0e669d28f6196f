"""Read-only reports that explain the jobs' decisions and show what needs repair."""
