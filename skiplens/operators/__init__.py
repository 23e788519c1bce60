"""DataFrame operators over the claim hierarchy: lines, jobs and claims."""
