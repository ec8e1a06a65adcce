"""Tests for connecting through a JDBC driver that is not on Spark's default classpath.

The driver is a stub and the URL and credentials are fake; no database server is involved.
"""

import subprocess
import sys
import zipfile
from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgerloom.sources.jdbc import session_database

STUB_DRIVER_SOURCE = """
import java.sql.*;
import java.util.Properties;

public class Stub implements Driver {
    public Connection connect(String url, Properties given) throws SQLException {
        if (!acceptsURL(url)) return null;
        throw new SQLException("reached as " + given.get("user") + "/" + given.get("password"));
    }
    public boolean acceptsURL(String url) { return url.startsWith("jdbc:stub:"); }
    public DriverPropertyInfo[] getPropertyInfo(String url, Properties given) { return null; }
    public int getMajorVersion() { return 1; }
    public int getMinorVersion() { return 0; }
    public boolean jdbcCompliant() { return false; }
    public java.util.logging.Logger getParentLogger() { return null; }
}
"""
CONNECT_SCRIPT = """
import sys
from ledgerloom.session import build_session
from ledgerloom.sources.jdbc import session_database

given = {"url": "jdbc:stub:books", "user": "ann", "password": "made-up"}
settings = {f"spark.ledgerloom.jdbc.{name}": value for name, value in given.items()}
spark = build_session("connector", "local[1]", {**settings, "spark.jars": sys.argv[1]})
with session_database(spark).connect():
    pass
"""


def test_jdbc_driver_from_jar_receives_configured_credentials(spark, tmp_path):
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(STUB_DRIVER_SOURCE)
    with zipfile.ZipFile(tmp_path / "stub.jar", "w") as jar:
        jar.writestr("Stub.class", bytes(compiler.getBytecodes()["Stub"]))
        jar.writestr("META-INF/services/java.sql.Driver", "Stub")
    command = [sys.executable, "-c", CONNECT_SCRIPT, str(tmp_path / "stub.jar")]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert "reached as ann/made-up" in result.stderr


def test_cluster_session_requires_explicit_database_config():
    cluster_session = SimpleNamespace(
        conf=SimpleNamespace(getAll={}), sparkContext=SimpleNamespace(master="yarn")
    )
    with pytest.raises(ValueError, match="every executor"):
        session_database(cluster_session)
